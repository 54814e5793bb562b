"""Translations of a short synthetic story, as ``(script, text)`` pairs keyed by language code."""

STORIES = {
    "it": (
        "latin",
        "La mattina abbiamo camminato a lungo vicino al fiume fino al vecchio ponte. I bambini "
        "giocavano nel parco, mentre i loro genitori compravano pane e frutta al mercato.",
    ),
    "pl": (
        "latin",
        "Rano długo szliśmy wzdłuż rzeki do starego mostu. Dzieci bawiły się w parku, a ich "
        "rodzice kupowali chleb i owoce na targu. Wieczorem zaczął padać deszcz.",
    ),
    "tr": (
        "latin",
        "Sabah nehir boyunca eski köprüye kadar uzun süre yürüdük. Çocuklar parkta oynarken "
        "aileleri pazardan ekmek ve meyve alıyordu. Akşam yağmur yağmaya başladı.",
    ),
    "vi": (
        "latin",
        "Buổi sáng chúng tôi đi bộ rất lâu dọc theo bờ sông đến cây cầu cũ. Trẻ em chơi trong "
        "công viên, còn bố mẹ mua bánh mì và trái cây ở chợ. Buổi tối trời bắt đầu đổ mưa.",
    ),
    "ru": (
        "cyrillic",
        "Утром мы долго шли вдоль реки к старому мосту. Дети играли в парке, а их родители "
        "покупали хлеб и фрукты на рынке. Вечером начался дождь.",
    ),
    "kk": (
        "cyrillic",
        "Таңертең біз өзен бойымен ескі көпірге дейін ұзақ жүрдік. Балалар саябақта ойнады, ал "
        "ата-аналары базардан нан мен жеміс сатып алды. Кешке жаңбыр жауа бастады.",
    ),
    "el": (
        "greek",
        "Το πρωί περπατήσαμε για ώρα δίπλα στο ποτάμι μέχρι την παλιά γέφυρα. Τα παιδιά έπαιζαν "
        "στο πάρκο, ενώ οι γονείς τους αγόραζαν ψωμί και φρούτα. Το βράδυ άρχισε να βρέχει.",
    ),
    "he": (
        "hebrew",
        "בבוקר הלכנו זמן רב לאורך הנהר עד הגשר הישן. הילדים שיחקו בפארק, וההורים שלהם קנו לחם "
        "ופירות בשוק. בערב התחיל לרדת גשם.",
    ),
    "ar": (
        "arabic",
        "في الصباح مشينا طويلا على ضفة النهر حتى الجسر القديم. كان الأطفال يلعبون في الحديقة، "
        "بينما اشترى آباؤهم الخبز والفاكهة من السوق. وفي المساء بدأ المطر.",
    ),
    "ur": (
        "arabic",
        "صبح ہم دریا کے کنارے پرانے پل تک دیر تک چلتے رہے۔ بچے پارک میں کھیل رہے تھے اور ان کے "
        "والدین بازار سے روٹی اور پھل خرید رہے تھے۔ شام کو بارش شروع ہو گئی۔",
    ),
    "hi": (
        "brahmic",
        "सुबह हम नदी के किनारे पुराने पुल तक देर तक चलते रहे। बच्चे पार्क में खेल रहे थे और उनके "
        "माता-पिता बाज़ार से रोटी और फल खरीद रहे थे। शाम को बारिश शुरू हो गई।",
    ),
    "pa": (
        "brahmic",
        "ਸਵੇਰੇ ਅਸੀਂ ਦਰਿਆ ਦੇ ਕੰਢੇ ਪੁਰਾਣੇ ਪੁਲ ਤੱਕ ਤੁਰਦੇ ਰਹੇ। ਬੱਚੇ ਪਾਰਕ ਵਿੱਚ ਖੇਡ ਰਹੇ ਸਨ ਅਤੇ ਉਨ੍ਹਾਂ ਦੇ "
        "ਮਾਪੇ ਬਾਜ਼ਾਰ ਤੋਂ ਰੋਟੀ ਅਤੇ ਫਲ ਖਰੀਦ ਰਹੇ ਸਨ। ਸ਼ਾਮ ਨੂੰ ਮੀਂਹ ਪੈਣ ਲੱਗਾ।",
    ),
    "ko": (
        "cjk",
        "아침에 우리는 강을 따라 오래된 다리까지 한참 걸었다. 아이들은 공원에서 놀았고 "
        "부모들은 시장에서 빵과 과일을 샀다. 저녁에는 비가 내리기 시작했다.",
    ),
    "ja": (
        "cjk",
        "朝、私たちは川に沿って古い橋まで長い間歩きました。子どもたちは公園で遊び、"
        "親は市場でパンと果物を買いました。夕方には雨が降り始めました。",
    ),
    "zh": (
        "cjk",
        "早上我们沿着河边走了很久，一直走到那座老桥。孩子们在公园里玩耍，"
        "他们的父母在市场上买面包和水果。傍晚开始下雨了。",
    ),
    "ka": (
        "other",
        "დილით დიდხანს მივდიოდით მდინარის გასწვრივ ძველ ხიდამდე. ბავშვები პარკში თამაშობდნენ, "
        "მშობლები კი ბაზარში პურსა და ხილს ყიდულობდნენ. საღამოს წვიმა დაიწყო.",
    ),
    "am": (
        "other",
        "ጠዋት በወንዙ ዳር እስከ አሮጌው ድልድይ ድረስ ለረጅም ጊዜ ተጓዝን። ልጆቹ በመናፈሻው ውስጥ ይጫወቱ ነበር፤ "
        "ወላጆቻቸው ደግሞ ከገበያ ዳቦና ፍራፍሬ ይገዙ ነበር። ማታ ዝናብ መዝነብ ጀመረ።",
    ),
}
